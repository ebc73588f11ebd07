"""roadstar: a Spark-native road-accident star-schema warehouse.

The package turns raw accident reports, a zip-code gazetteer and a free-text
airport weather log into four dimensions (place, time, daylight, weather) and
one fact table, and answers analytical questions over them.

Layout:
  schemas     declared input and output schemas
  functions/  column expressions (time arithmetic, log tokens, surrogate keys)
  operators/  reusable DataFrame operators (deterministic dedup, slot
              expansion, nearest-in-time join, connected grid regions)
  sources/    readers for the raw inputs and the stored warehouse tables
  plans/      the warehouse jobs and reports, composed from the operators
  streaming/  Structured Streaming versions of the ingestion jobs
"""

REGIONS = ("Central", "Eastern", "Mountain", "Pacific")
