"""Outputs.  Each sink is a payload transform (a DataFrame you can check)
plus a writer that delivers it."""
