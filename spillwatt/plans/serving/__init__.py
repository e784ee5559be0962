"""Jobs that publish and query the star schema."""
