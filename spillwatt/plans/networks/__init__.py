"""Connected components and distances in the plant code and joint ownership graphs."""
