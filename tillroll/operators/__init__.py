"""DataFrame → DataFrame operators for every layer and report of the warehouse."""
