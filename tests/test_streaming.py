"""Check that streaming results do not depend on arrival order, batching or restarts."""

import os
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmscope.plans.load import load_release
from firmscope.queries import marts, streams, streams_sql
from firmscope.queries.defaults import AS_OF
from firmscope.session import changed_settings
from firmscope.sources.inputs import read_input, stream_input, stream_parquet
from firmscope.sources.landing import FileRequest, read_landing
from firmscope.streaming import archive_load, deliveries, flows
from tests.landed import NEW, OLD, faulty_landing, valid_records, read_archives
from tests.made_up import SAMPLE_REGISTRY
from tests.support import (
    build_zip_archive,
    assert_matches_sql,
    assert_same_rows,
    write_landing_files,
    stop_before_writing,
    zipped,
)


def stream_in_batches_with_restart(
    spark, source_dir: str, table: str, stream_dir: Path, start_query, sink_table: str
) -> None:
    """Stream a table's rows in three randomized batches, interrupting the query during the second."""
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))
    input_dir = stream_dir / f"{table}.parquet"
    input_dir.mkdir()
    for batch in range(3):
        pq.write_table(
            rows.take(shuffled_indices[batch::3]), input_dir / f"part{batch}.parquet"
        )
        if batch == 1:
            with stop_before_writing(sink_table):
                start_query(
                    stream_input(spark, str(stream_dir), table)
                ).awaitTermination()
        else:
            start_query(stream_input(spark, str(stream_dir), table)).awaitTermination()


def test_monthly_flows(spark, messy, warehouse, tmp_path):
    def start_query(stream_df):
        return flows.start_monthly_flows(
            stream_df, marts.dim_activity(spark, messy), warehouse, AS_OF
        )

    stream_in_batches_with_restart(
        spark, messy, "estabelecimentos", tmp_path, start_query, flows.LIVE_FLOWS
    )
    assert_matches_sql(
        flows.live_flows(warehouse).read(), messy, streams_sql.LIVE_MONTHLY_FLOWS
    )


def test_monthly_flows_reflect_staging_loads(spark, nine_sites, warehouse, tmp_path):
    table_name = "estabelecimentos"
    archives = {
        f"{NEW}/{table_name.title()}{n}.zip": build_zip_archive(
            table_name, SAMPLE_REGISTRY[table_name][n::2]
        )
        for n in (0, 1)
    }
    landing = read_landing(spark, write_landing_files(tmp_path / "landing", archives))

    def run_flows_from_staging():
        activities_df = marts.dim_activity(spark, nine_sites)
        flows.follow_staging(
            warehouse.staging(table_name), activities_df, warehouse, AS_OF
        ).awaitTermination()
        return flows.live_flows(warehouse).read()

    load_release(landing, warehouse, request=FileRequest(file="Estabelecimentos0"))
    with stop_before_writing(f"staging/{table_name}"):
        load_release(landing, warehouse)
    assert not run_flows_from_staging().isEmpty()
    load_release(landing, warehouse, request=FileRequest(file="Estabelecimentos1"))
    with stop_before_writing(flows.LIVE_FLOWS):
        run_flows_from_staging()
    assert_matches_sql(
        run_flows_from_staging(), nine_sites, streams_sql.LIVE_MONTHLY_FLOWS
    )

    load_release(landing, warehouse, replace=True)
    assert_matches_sql(
        run_flows_from_staging(), nine_sites, streams_sql.LIVE_MONTHLY_FLOWS
    )
    warehouse.staging("cnaes").replace(read_input(spark, nine_sites, "cnaes"))
    assert_same_rows(
        streams.live_monthly_flows(spark, warehouse.root, AS_OF),
        run_flows_from_staging(),
    )
    with pytest.raises(ValueError, match="follow_staging"):
        stream_parquet(spark, warehouse.staging(table_name).folder, "uf string")


@pytest.mark.parametrize("compact_after", [2, 32])
def test_current_status(spark, messy, warehouse, tmp_path, compact_after):
    def start_query(stream_df):
        return deliveries.start_current_status(
            stream_df, warehouse, compact_after=compact_after
        )

    stream_in_batches_with_restart(
        spark, messy, "atualizacoes", tmp_path, start_query, deliveries.CURRENT_STATUS
    )
    table = deliveries.current_status(warehouse)
    assert len(table.batches()) <= compact_after
    assert_matches_sql(table.read(), messy, streams_sql.CURRENT_STATUS)


def test_delivery_quality(spark, messy, warehouse, tmp_path):
    def start_query(stream_df):
        return deliveries.start_delivery_quality(
            stream_df, read_input(spark, messy, "cnaes"), warehouse
        )

    original_conf = spark.conf.getAll
    stream_in_batches_with_restart(
        spark, messy, "atualizacoes", tmp_path, start_query, deliveries.DELIVERY_QUALITY
    )
    quality_df = deliveries.delivery_quality(warehouse).read()
    assert_matches_sql(quality_df, messy, streams_sql.DELIVERY_QUALITY)
    assert spark.conf.getAll == original_conf


def test_state_partition_count_is_capped(spark, nine_sites, warehouse):
    stream_df = stream_input(spark, nine_sites, "estabelecimentos")
    activities_df = marts.dim_activity(spark, nine_sites)
    with changed_settings(spark, {"spark.sql.shuffle.partitions": 1000}):
        flows.start_monthly_flows(
            stream_df, activities_df, warehouse, AS_OF
        ).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1000"
    state_dir = Path(warehouse.stream_folder(flows.LIVE_FLOWS), "state", "0")
    assert 0 < len(list(state_dir.glob("[0-9]*"))) <= 32


def compute_expected_totals(folder: str) -> list[tuple]:
    loaded_counts = Counter()
    failed_counts = Counter()
    record_counts = Counter()
    for archive in read_archives(folder):
        key = archive.release, archive.table
        (failed_counts if archive.records is None else loaded_counts)[key] += 1
        record_counts[key] += len(archive.records or ())
    return [
        (*key, loaded_counts[key], failed_counts[key], record_counts[key])
        for key in record_counts
    ]


@pytest.mark.parametrize("folder", ["sample", "messy", "empty"], indirect=True)
def test_archive_load_from_file_table(spark, folder):
    assert_same_rows(
        streams.archive_load_totals(spark, folder), compute_expected_totals(folder)
    )


def test_late_arriving_archives_load_exactly_once_across_restart(
    messy, warehouse, tmp_path
):
    files = list(faulty_landing().items())
    early_files = dict(files[::2])
    late_files = dict(files[1::2])
    landing_dir = write_landing_files(tmp_path / "landing", early_files)
    archive_load.start_archive_load(
        landing_dir, warehouse, files_per_batch=8
    ).awaitTermination()

    write_landing_files(Path(landing_dir), late_files)
    for path in late_files:
        os.utime(Path(landing_dir, path), (1e9, 1e9))
    with stop_before_writing(archive_load.ARCHIVE_LOG):
        archive_load.start_archive_load(landing_dir, warehouse).awaitTermination()
    archive_load.start_archive_load(landing_dir, warehouse).awaitTermination()

    log_df = archive_load.archive_log(warehouse).read()
    assert_same_rows(archive_load.load_totals(log_df), compute_expected_totals(messy))
    assert all(row.detalhe for row in log_df.filter("status = 'erro'").collect())
    for release in (OLD, NEW):
        staged_df = warehouse.release(release).staging("estabelecimentos").read()
        assert_same_rows(
            staged_df, valid_records(read_archives(messy, release), "estabelecimentos")
        )


def test_hidden_files_are_logged_once_and_log_is_compacted(warehouse, tmp_path):
    hidden_names = ["_x", ".y", "_a=b", ""]
    regular_names = ["Cnaes0", "Cnaes1", "Cnaes2"]
    landing_dir = write_landing_files(
        tmp_path / "landing",
        {f"{NEW}/{name}.zip": zipped("1;a") for name in hidden_names + regular_names},
    )
    archive_load.start_archive_load(
        landing_dir, warehouse, None, 2, compact_after=1
    ).awaitTermination()
    log_table = archive_load.archive_log(warehouse)
    expected = [
        (name, "ok" if name in regular_names else "erro")
        for name in hidden_names + regular_names
    ]
    assert_same_rows(log_table.read().select("arquivo", "status"), expected)
    assert len(log_table.batches()) == 1
