"""Change-data-capture: decoding change messages and keeping tables current."""
