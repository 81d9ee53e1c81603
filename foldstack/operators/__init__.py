"""Schema-agnostic DataFrame transformations. The columns to operate on are passed as arguments."""
