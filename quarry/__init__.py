"""quarry: turn question-and-answer site dumps into validated, query-ready Spark tables.

The package is organised by the kind of work each module does:

* ``sources``    reading dumps (XML row lines, XML files, Parquet) and staging them;
* ``functions``  column expressions (tag tokens, HTML to text, entity decoding);
* ``operators``  reusable DataFrame operators (version reduction, tag bridge,
                 quality constraints, keys, graph ranking, sketches, models);
* ``plans``      the jobs analysts and the load run, built from the operators;
* ``streaming``  Structured Streaming variants of the arrival-file jobs.

Every function takes a ``SparkSession`` or DataFrames supplied by the caller and
returns DataFrames; nothing is collected to the driver except small metadata.
"""

__version__ = "0.1.0"
