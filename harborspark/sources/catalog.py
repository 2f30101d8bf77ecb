"""Register the monitoring tables and their views in the catalog for SQL clients.

A single global temp view unions all five tables of one commit and is replaced after every commit.
The ten published views are defined once on top of it. A query resolves it only once, so it never
sees a partial commit. The optimizer prunes the tables that a view does not use.
"""

import threading
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from harborspark.functions.time import to_micros
from harborspark.operators.port import PortState
from harborspark.operators.views import VIEWS, render_view_sql
from harborspark.scaling.frames import union_by_name
from harborspark.settings import LookbackWindows
from harborspark.sources.store import Snapshot, Store
from harborspark.tables import MONITORING_TABLES, RESOLUTIONS

AS_OF_VARIABLE = "monitoring_as_of"
_STORED_TABLES = (*MONITORING_TABLES, RESOLUTIONS)


def read_port_state(snapshot: Snapshot) -> PortState:
    """Read the five monitoring tables from a snapshot."""
    return PortState(
        **{table.name: snapshot.read(table) for table in MONITORING_TABLES}
    )


class PublishedViews:
    """A store's five tables and five views, exposed as ``global_temp.<prefix><name>``."""

    KINDS = {table.name: "table" for table in MONITORING_TABLES} | dict.fromkeys(
        VIEWS, "view"
    )

    def __init__(self, store: Store, lookback_windows: LookbackWindows, prefix: str):
        self._store = store
        self._look_backs = lookback_windows
        self._prefix = prefix
        self._state = f"{prefix}monitoring_tables"
        self._shown = Snapshot(store, version=-1)
        self._showing = threading.Lock()
        store.follow(self._state, self._show)

    def share(self, as_of: datetime | None = None) -> None:
        """Create the global temp views, with lookbacks relative to ``as_of`` or the query time."""
        as_of_sql = (
            "current_timestamp()"
            if as_of is None
            else f"timestamp_micros({to_micros(as_of)})"
        )
        for name, query in self._definitions(as_of_sql).items():
            view_clause = f"GLOBAL TEMPORARY VIEW {self._prefix}{name}"
            self._store.spark.sql(f"CREATE OR REPLACE {view_clause} AS {query}")

    def attach(self, session: SparkSession, as_of: datetime | None = None) -> None:
        """Create unprefixed temp views in a session of this application, with its own ``as_of``."""
        set_as_of(session, as_of)
        as_of_sql = f"coalesce({AS_OF_VARIABLE}, current_timestamp())"
        for name, query in self._definitions(as_of_sql).items():
            session.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")

    def refresh(self) -> None:
        """Pick up commits from other processes. This process's commits are visible immediately."""
        self._show(self._store.snapshot())

    def _show(self, snapshot: Snapshot) -> None:
        with self._showing:
            published = self._shown
            has_changed = any(
                snapshot.folders(table) != published.folders(table)
                for table in _STORED_TABLES
            )
            if snapshot.version > published.version and (
                has_changed or published.version < 0
            ):
                tables = vars(read_port_state(snapshot)).items()
                union_df = union_by_name(
                    df.withColumn("table_name", F.lit(name)) for name, df in tables
                )
                union_df.createOrReplaceGlobalTempView(self._state)
                self._shown = snapshot

    def _definitions(self, as_of_sql: str) -> dict[str, str]:
        table_queries = {
            t.name: f"(SELECT {', '.join(t.columns)} FROM port WHERE table_name = '{t.name}')"
            for t in MONITORING_TABLES
        }
        view_queries = {
            name: f"({render_view_sql(view, as_of_sql, self._look_backs).format(**table_queries)})"
            for name, view in VIEWS.items()
        }
        port_cte = f"WITH port AS (SELECT * FROM global_temp.{self._state})"
        return {
            name: f"{port_cte} SELECT * FROM {query}"
            for name, query in (table_queries | view_queries).items()
        }


def publish(
    store: Store,
    as_of: datetime | None = None,
    lookback_windows: LookbackWindows = LookbackWindows(),
    prefix: str = "",
) -> PublishedViews:
    """Publish a store as global temp views, and as unprefixed temp views in its own session.

    The views reflect every subsequent commit. ``prefix`` avoids name collisions between stores.
    """
    views = PublishedViews(store, lookback_windows, prefix)
    views.share(as_of)
    views.attach(store.spark, as_of)
    return views


def set_as_of(spark: SparkSession, as_of: datetime | None) -> None:
    """Set the reference time for a session's lookback windows; ``None`` uses the query time.

    SQL clients can do the same with ``SET VARIABLE monitoring_as_of = ...``.
    """
    as_of_sql = "NULL" if as_of is None else f"timestamp_micros({to_micros(as_of)})"
    spark.sql(
        f"DECLARE OR REPLACE VARIABLE {AS_OF_VARIABLE} TIMESTAMP DEFAULT {as_of_sql}"
    )
