"""Read from the first available of several redundant data sources."""

import logging
from collections.abc import Callable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.errors import MissingDataError
from sillon.execution import materialize

log = logging.getLogger(__name__)


def read_with_fallback(sources: Mapping[str, Callable[[], DataFrame]]) -> DataFrame:
    """Return the rows of the first readable source, with the source name in ``origine``.

    Reads are lazy, so a corrupt file or lost connection only surfaces on an action. The result is materialized
    here so that such errors trigger the fallback instead of failing later in the caller.
    """
    failures = []
    for name, read_source in sources.items():
        try:
            return materialize(read_source()).withColumn("origine", F.lit(name))
        except (MissingDataError, PySparkException, Py4JJavaError) as error:
            reason = str(error).partition("\n")[0]
            log.warning("source %s cannot be read: %s", name, reason)
            failures.append(f"{name}: {reason}")
    raise MissingDataError(f"no source can be read ({'; '.join(failures)})")
