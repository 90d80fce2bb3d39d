"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.analysis import queries as analysis
from tillroll.plans.dashboard import queries as dashboard
from tillroll.plans.ingest import queries as ingest
from tillroll.plans.learning import queries as learning
from tillroll.plans.quality import queries as quality
from tillroll.plans.sales import queries as sales
from tillroll.plans.streams import queries as streams
from tillroll.plans.upkeep import queries as upkeep

Query = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Query] = {
    name: member
    for module in (
        ingest,
        sales,
        dashboard,
        quality,
        upkeep,
        analysis,
        streams,
        learning,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
