"""DataFrame operators of the ranking workflow."""
