"""Sending one request per row from Spark executors, and keeping the receipts.

Requests are DataFrame rows with ``_url``, ``_kind``, ``_key`` and ``_body``
columns plus any columns to carry into the receipt; ``_kind`` and ``_key``
together name a request.  They are sent from ``mapInArrow`` tasks:

* by default all requests of a sensor go out from one task, one after the
  other in order of arrival;
* a task may have several requests open at once, in lanes with a connection
  each; a sensor's requests stay in one lane;
* the number of tasks times that of lanes bounds the requests in flight
  against the server;
* many requests go out in consecutive portions, so that the task of a sensor
  with a large share of them never has to sort all of these at once;
* a failed transport gives a receipt with a null status and the error, and
  the task carries on.

Receipts go to a journal (:mod:`obsrelay.sinks.journal`) while the tasks run.
What has a receipt there isn't sent again, neither by a task that is tried
again nor by a job that continues the journal of one that broke off.  Only
requests whose answer came in the last moments before a crash can be repeated.
"""

from __future__ import annotations

import copy
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsrelay.config import Connector
from obsrelay.session import materialize, shuffles_removed
from obsrelay.sinks.journal import REQUEST_KEY, TaskReceipts, qualified, read_journal
from obsrelay.sinks.transport import Answer, Transport

ANSWER_FIELDS = [
    T.StructField("status_code", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("response", T.StringType()),
    T.StructField("error", T.StringType()),
]
_ROWS_PER_LANE = 100


class Lanes:
    """Sends requests side by side; those of one owner go out one after the other."""

    def __init__(self, transport: Transport, count: int):
        self.transports = [transport] + [copy.copy(transport) for _ in range(count - 1)]
        self.pool = ThreadPoolExecutor(count) if count > 1 else None

    def post(self, requests: list[tuple[str, str, str, str]], owners: list) -> list[Answer]:
        answers: list = [None] * len(requests)
        lanes = [[] for _ in self.transports]
        for place, owner in enumerate(owners):
            lanes[hash(owner) % len(lanes)].append(place)

        def run(transport: Transport, places: list[int]) -> None:
            for place in places:
                answers[place] = transport.post(*requests[place])

        for _ in (self.pool.map if self.pool else map)(run, self.transports, lanes):
            pass
        return answers

    def close(self) -> None:
        if self.pool:
            self.pool.shutdown()
        for transport in self.transports:
            transport.close()


def _sender(transport: Transport, carried: list[str], owner: str, folder: str, in_flight: int, seconds: float):
    def send(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        lanes = Lanes(transport, in_flight)
        try:
            with TaskReceipts(f"{folder}/task={TaskContext.get().partitionId()}", seconds) as receipts:
                done = receipts.sent_before()
                for batch in batches:
                    for start in range(0, batch.num_rows, _ROWS_PER_LANE * in_flight):
                        part = batch.slice(start, _ROWS_PER_LANE * in_flight)
                        if done:
                            keys = zip(*(part.column(name).to_pylist() for name in REQUEST_KEY), strict=True)
                            part = part.filter(pa.array([key not in done for key in keys], pa.bool_()))
                        fields = (part.column(name).to_pylist() for name in ("_url", "_body", "_kind", "_key"))
                        answers = lanes.post(list(zip(*fields, strict=True)), part.column(owner).to_pylist())
                        columns = {name: part.column(name) for name in carried}
                        columns["status_code"] = pa.array([a.status for a in answers], pa.int32())
                        columns["location"] = pa.array([a.location for a in answers], pa.string())
                        columns["response"] = pa.array([a.text for a in answers], pa.string())
                        columns["error"] = pa.array([a.error for a in answers], pa.string())
                        receipts.add(pa.RecordBatch.from_pydict(columns))
                    yield pa.RecordBatch.from_pydict({"requests": pa.array([batch.num_rows], pa.int64())})
        finally:
            lanes.close()

    return send


def ship_package() -> None:
    """Pickle this package's code by value, so workers need not have it installed."""
    import obsrelay
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(obsrelay)


def portions(rows: DataFrame, by: str, size: int) -> list[DataFrame]:
    """The rows in consecutive ranges of the number ``by``, about ``size`` rows each."""
    count = -(-rows.count() // size)
    if count < 2:
        return [rows]
    shares = [part / count for part in range(1, count)]
    ends = sorted(set(rows.agg(F.percentile_approx(by, shares, 100 * count)).first()[0]))
    value = F.col(by)
    between = [(value > start) & (value <= end) for start, end in zip(ends, ends[1:])]
    return [rows.filter(part) for part in (value.isNull() | (value <= ends[0]), *between, value > ends[-1])]


def send_requests(
    requests: DataFrame,
    transport: Transport,
    order: list[str],
    path: str,
    connector: Connector = Connector(),
    tasks: int | None = None,
    strict_order: bool = True,
    shape: Callable[[DataFrame], DataFrame] | None = None,
    rows_at_once: int | None = None,
) -> DataFrame:
    """Send every request without a receipt under ``path`` and return all receipts there.

    ``order`` names the column whose values' requests go out one after the
    other, then the columns that order them.  Such a value has one task.
    ``strict_order=False`` gives that up where a value with a large share of
    the rows would hold up the job: rows are then cut into sorted ranges that
    are sent side by side.  The connector says how many requests a task has
    open at once, and how often it writes receipts.

    ``shape`` turns rows into requests where they are sent, so that only the
    rows are moved and sorted.  ``rows_at_once`` bounds a portion; the second
    column of ``order`` must then be a number, and the rows a written table.
    """
    ship_package()
    spark = requests.sparkSession
    shape = shape or (lambda rows: rows)
    fields = [f for f in shape(requests).schema.fields if f.name not in ("_url", "_body")]
    carried = [f.name for f in fields]
    schema = T.StructType(fields + ANSWER_FIELDS)
    earlier = read_journal(spark, path, schema)
    continued = not earlier.isEmpty()
    if continued:
        keys = earlier.select(*REQUEST_KEY)
        requests, shape = shape(requests).join(keys, REQUEST_KEY, "left_anti"), lambda rows: rows
        if rows_at_once:
            requests = materialize(requests)
    parts = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    for portion in portions(requests, order[1], rows_at_once) if strict_order and rows_at_once else [requests]:
        if strict_order:
            dealt = portion.repartition(parts, order[0])
        else:
            dealt = portion.repartitionByRange(parts, *order)
        # By arrival, so that lanes find requests of several sensors next to each other.
        ordered = shape(dealt.sortWithinPartitions(*order[1:], order[0]))
        folder = f"{qualified(spark, path)}/run={uuid.uuid4().hex[:12]}"
        send = _sender(transport, carried, order[0], folder, connector.in_flight, connector.commit_seconds)
        with shuffles_removed(spark):
            ordered.mapInArrow(send, "requests bigint").write.format("noop").mode("overwrite").save()
    receipts = read_journal(spark, path, schema)
    # A worker of the broken-off job may have gone on for a moment.
    return receipts.dropDuplicates(REQUEST_KEY) if continued else receipts


def append_rows(rows: DataFrame, path: str) -> None:
    rows.write.mode("append").parquet(path)
