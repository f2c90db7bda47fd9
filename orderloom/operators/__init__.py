"""Generic DataFrame transformations that are independent of the order schema."""
