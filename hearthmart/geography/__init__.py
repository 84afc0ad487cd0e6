"""Geographic transformations: crosswalks, ZIP adjacency and proximity, and place name resolution."""
