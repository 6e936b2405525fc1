"""reelcast: movie-recommendation analytics on Spark DataFrames.

The package loads ratings, a movie catalogue, user profiles and saved factor
models; profiles and cleans ratings; scores, trains and tunes factor models;
recommends movies; finds similar movies and like-minded users; clusters
latent vectors; and keeps running totals over a rating stream.

Layout:

* ``sources``    readers and writers: tables, raw text lines, model folders
* ``functions``  column expressions: vector maths, hashing, parsing, dates
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      named jobs taking ``(spark, folder)`` that compose operators
* ``streaming``  Structured Streaming jobs over the rating stream
"""

__version__ = "0.1.0"
