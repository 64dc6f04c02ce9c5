"""Road network and traffic analyses."""
