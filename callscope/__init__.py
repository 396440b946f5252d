"""callscope: contact-centre call analytics on Spark.

Scores call summaries for sentiment, summarises how each call opened and closed,
flags unusual calls with a distributed Isolation Forest and reports on them by
topic, agent and hour, on tables and on streams.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # UDFs defined in this package are pickled with their code, so Python
    # workers run them without having the package installed.
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
