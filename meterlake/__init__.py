"""meterlake: an hourly taxi-trip warehouse on Spark.

Landed trip files become a bronze append log, a cleaned and deduplicated
silver table, and a gold star schema (date, location and payment dimensions,
a trip fact, daily and monthly zone metrics), with data-quality checks at each
layer. Everything runs as Spark DataFrame plans.
"""
