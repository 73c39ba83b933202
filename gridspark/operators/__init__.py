"""DataFrame operators: grids, neighbourhoods, regions, ordered data, edits and run logs."""
