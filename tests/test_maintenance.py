import csv
import io
from collections import Counter
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from moneytrail.operators import paths
from moneytrail.operators.dedup import accepted_transfers
from moneytrail.operators.enrich import enrich
from moneytrail.plans.maintenance.jobs import graph_bulk_export, path_graph_tables
from moneytrail.plans.workspace import Workspace
from moneytrail.schemas import PATH
from moneytrail.sinks import repairs
from moneytrail.sinks.bulk_files import export_bulk_files
from moneytrail.sinks.quarantine import ENRICH_STAGE, build_message_rejects
from tests.compare import assert_rows


@pytest.fixture
def work(spark, awkward_dataset):
    return Workspace(spark, awkward_dataset)


def test_each_path_produces_three_edges_and_four_unique_vertices(
    spark, work, awkward_dataset
):
    stored_paths = set(work.data.stored_paths().collect())
    edges_df = path_graph_tables(spark, awkward_dataset)
    expected = []
    for path in stored_paths:
        payer = path[0:2]
        origin = path[2:5]
        destination = path[6:9]
        payee = path[9:11]
        expected += [
            ("OWNS", None, "Customer", *payer, None, None, *origin),
            ("OWNS", None, "Customer", *payee, None, None, *destination),
            (
                "TRANSFER_TO",
                path.amount,
                "Account",
                origin[0],
                None,
                *origin[1:],
                *destination,
            ),
        ]
    assert_rows(edges_df.drop("from_vertex", "to_vertex"), expected)

    vertices_df = paths.build_path_vertices(
        paths.assign_path_ids(work.data.stored_paths().repartition(3))
    )
    assert vertices_df.select("vertex").distinct().count() == 4 * len(stored_paths)
    endpoints_df = (
        edges_df.select("from_vertex", "from_key")
        .union(edges_df.select("to_vertex", "to_account"))
        .distinct()
    )
    assert_rows(endpoints_df, vertices_df.select("vertex", "entity_key"))


def test_bulk_files_round_trip_every_path(work, tmp_path):
    def read_bulk_csv(kind):
        (header,) = (tmp_path / f"{kind}_header").glob("part-*")
        text = "".join(
            part.read_bytes().decode() for part in (tmp_path / kind).glob("part-*")
        )
        return list(
            csv.DictReader(
                io.StringIO(text, newline=""), header.read_text().strip().split(",")
            )
        )

    paths_df = work.data.stored_paths()
    paths_df = paths_df.union(
        paths_df.withColumn("src_customer_name", F.lit(' "Doe, J"\\\n'))
    )
    export_bulk_files(paths_df, str(tmp_path))
    nodes = {row[":ID"]: row for row in read_bulk_csv("nodes")}
    relationships = read_bulk_csv("relationships")
    owners = {
        row[":END_ID"]: nodes[row[":START_ID"]]
        for row in relationships
        if row[":TYPE"] == "OWNS"
    }
    get_account = itemgetter("accountNumber", "cardNumber", "expiration")
    get_customer = itemgetter("custId", "name")
    transfers = [
        tuple(row.values()) for row in relationships if row[":TYPE"] == "TRANSFER_TO"
    ]
    exported_paths = [
        (
            *get_customer(owners[src]),
            *get_account(nodes[src]),
            float(amount),
            *get_account(nodes[dst]),
            *get_customer(owners[dst]),
        )
        for src, dst, _, amount in transfers
    ]
    assert_rows(paths_df.distinct(), exported_paths)
    assert len(nodes) == 4 * len(exported_paths)


def test_bulk_export_job_writes_four_nodes_and_three_relationships_per_path(
    spark, work, awkward_dataset
):
    path_count = work.data.stored_paths().distinct().count()
    line_counts_df = (
        graph_bulk_export(spark, awkward_dataset).distinct().groupBy("kind").count()
    )
    assert_rows(
        line_counts_df, [("nodes", 4 * path_count), ("relationships", 3 * path_count)]
    )


def test_rebuild_accounts_for_every_row_and_overwrites_on_rerun(work):
    history_df = work.data.history()
    directory = work.data.directory()
    work.graph.append(work.data.stored_paths())
    for _ in range(2):
        rebuilt_df = repairs.rebuild_graph(
            history_df, directory, work.graph, work.quarantine
        )
        assert (
            sum(row.transfers for row in rebuilt_df.collect())
            + work.quarantine.table.read().count()
            == history_df.count()
        )
        assert_rows(work.graph.read(), rebuilt_df.select(*PATH.names))


def test_refresh_graph_is_idempotent(work):
    work.graph.append(work.data.stored_paths())
    directory = work.data.directory(next_export=True)
    first_df, second_df = (
        repairs.refresh_graph(work.graph, directory) for _ in range(2)
    )
    assert first_df.filter("changed_rows > 0").count() > 0
    assert_rows(second_df, first_df.selectExpr(*PATH.names, "1L", "0L"))


def test_merge_into_rebuilt_graph_inserts_only_missing_paths(work):
    history_df = work.data.history()
    directory = work.data.directory()
    rebuilt_df = repairs.rebuild_graph(
        history_df, directory, work.graph, work.quarantine
    ).select(*PATH.names)
    source_df = rebuilt_df.union(work.data.stored_paths())
    work.graph.merge(source_df)
    assert_rows(work.graph.read(), source_df.distinct())


def test_replay_rejects_is_idempotent(work):
    enriched_df = enrich(
        accepted_transfers(work.data.deliveries()), work.data.directory()
    )
    work.quarantine.add(build_message_rejects(enriched_df, ENRICH_STAGE))
    quarantined_count = work.quarantine.table.read().count()
    directory = work.data.directory(next_export=True)

    retried_df = repairs.replay_rejects(work.quarantine, directory, work.graph)
    graph_rows = work.graph.read().collect()
    rejected_rows = work.quarantine.table.read().collect()
    assert (
        0
        < retried_df.filter("reason IS NULL").count()
        == quarantined_count - len(rejected_rows)
    )
    assert_rows(paths.to_paths(retried_df).distinct(), graph_rows)

    repairs.replay_rejects(work.quarantine, directory, work.graph)
    assert_rows(work.graph.read(), graph_rows)
    assert_rows(work.quarantine.table.read(), rejected_rows)


def test_backfill_does_not_reinsert_compacted_duplicates(work):
    history_df = work.data.history()
    work.warehouse.append(history_df)
    for compact in (work.warehouse.compact_by_day, work.warehouse.compact):
        compact()
        assert work.warehouse.append_missing(history_df).count() == 0


def test_compaction_includes_later_appends_and_accumulates_duplicate_counts(work):
    history_df = work.data.history()
    for append_count in (1, 2):
        work.warehouse.append(history_df)
        compacted_df = work.warehouse.compact_by_day()
        assert (
            sum(row.copies for row in compacted_df.collect())
            == append_count * history_df.count()
        )
        assert set(
            Counter(
                Path(file).parent.name for file in compacted_df.inputFiles()
            ).values()
        ) == {1}
    work.warehouse.create_if_missing()
    assert_rows(work.warehouse.read(), history_df.distinct())
