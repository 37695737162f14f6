"""reelhouse: the data jobs of an online film store and a document library, on Spark.

Catalogue search and ranking, cart pricing, bulk checkout, stock and rating
upkeep, sales and customer reports, cascading purges, integrity audits and
document access audits, each written as DataFrame transformations or
Structured Streaming jobs over whole tables.
"""
