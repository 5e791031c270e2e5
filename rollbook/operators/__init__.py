"""DataFrame transformations, with one module per subject area."""
