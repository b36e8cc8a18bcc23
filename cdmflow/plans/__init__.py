"""Jobs that wire operators over a folder of input tables."""
