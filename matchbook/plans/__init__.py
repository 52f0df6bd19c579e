"""Whole jobs built from the operators: snapshot builds and loads, inbound matching,
outbound comparison and the month-end run."""
