"""The feature store: feature view definitions, offline logs, online tables and the user-product pair cache."""
