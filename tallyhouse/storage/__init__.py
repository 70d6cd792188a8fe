"""Working directories and output tables that tolerate executor loss and interrupted runs."""
