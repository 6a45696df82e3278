"""mentiongraph: find where dictionary terms (drug names) are mentioned in publication feeds,
build the mention graph in flat and nested form, rank journals, and report on a shop's sales
ledger -- all as Spark DataFrame plans that scale with the data.

Layout:
    sources/    readers and writers: parquet tables, CSV/JSON datasets, graph folders
    functions/  column expressions: date parsing, escape and whitespace cleanup, records
    operators/  reusable DataFrame operators: substring linking, ranking, graph algorithms,
                similarity
    plans/      the jobs: cleaning, graphs, rankings, checks, analytics, sales
    streaming/  Structured Streaming versions of the jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
