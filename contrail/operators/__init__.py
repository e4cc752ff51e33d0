"""DataFrame operators: star schema, silver layer, rotations, crew, marts, quality, yearly delays."""
