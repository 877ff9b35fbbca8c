"""Reusable DataFrame operators: table contracts, iterative graph algorithms
and models, each independent of where its input comes from."""
