"""Mirror all pages available from the publishers into a page archive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierseries.model import TIERS
from tierseries.operators import archive, pages
from tierseries.operators.catalog import CATALOG_KEY, parse_index_pages
from tierseries.overlap import run_concurrently
from tierseries.scratch import checkpointed
from tierseries.sources.publishers import WebPublisher
from tierseries.sources.tables import Tables
from tierseries.sources.warehouse import Warehouse


def mirror(
    publisher: WebPublisher, tables: Tables, warehouse: Warehouse, today: date
) -> DataFrame:
    """Fetch all three index pages of every series, then every month page they list.

    Responses are appended to ``index_pages`` and ``month_pages`` in ``tables``, and invalid ones
    also go to the warehouse's rejects tables. A resumed run fetches only the pages it has not yet
    saved, plus, if resumed on a later day, those that may have changed since.
    Returns a summary, per series and tier, of what this run added to the archive.
    """
    publisher = publisher.for_job("mirror")
    index_pages = publisher.index_pages(publisher.sources, today, TIERS)
    listings = checkpointed(parse_index_pages(index_pages))
    available_months = listings.select(
        *CATALOG_KEY, F.explode("months").alias("month_start")
    )
    month_pages = publisher.month_pages(available_months, today)
    archived_indexes, archived_months, *_ = run_concurrently(
        warehouse.spark,
        lambda: tables.add_fetches("index_pages", index_pages),
        lambda: tables.add_fetches("month_pages", month_pages),
        lambda: warehouse.rejected_indexes.append_new(
            listings.filter(~pages.is_valid_page())
        ),
        lambda: warehouse.reject_unsound(pages.validate_pages(month_pages)),
    )
    publisher.finish_run()
    return archive.describe_mirror(archived_indexes, archived_months)
