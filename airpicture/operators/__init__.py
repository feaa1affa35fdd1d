"""DataFrame-to-DataFrame jobs over units, pairs, commands and feeds."""
