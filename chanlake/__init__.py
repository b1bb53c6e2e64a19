"""chanlake: a Spark warehouse for messages and photos from public broadcast channels.

The package lands channel exports in a JSON lake, upserts the lake into a raw
table, models the raw messages as a star schema (staging view, channel and
calendar dimensions, a date-partitioned message fact), checks the result, and
answers product, price, availability, visual-content and posting-trend
questions over it.  Every job is a DataFrame function; I/O stays at the edges.
"""

__all__ = ["session"]
