"""The HR warehouse jobs: each composes the operators over the input tables."""
