"""Column-level helpers: money, calendar arithmetic, scaling, network math."""
