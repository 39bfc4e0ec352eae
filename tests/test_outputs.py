"""Jobs that write: the written tables read back exactly, in the right layout."""

import json
import os
from pyspark.sql import functions as F

from compare import diff_rows
from lens.plans.chat import chat_log_export, conversation_logs
from lens.plans.enrich import enrich_order_lines, order_lines, wide_order_lines, wide_orders_export
from lens.session import work_path
from lens.sources.tables import Sources


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_wide_export_round_trip_and_month_folders(spark, tiny):
    first = wide_orders_export(spark, tiny)
    want = wide_order_lines(Sources(spark, tiny))
    assert not diff_rows([tuple(r) for r in first.collect()], [tuple(r) for r in want.collect()])
    placed = first.select("purchase_month", F.input_file_name().alias("f")).collect()
    for r in placed:
        folder = "__HIVE_DEFAULT_PARTITION__" if r["purchase_month"] is None else r["purchase_month"]
        assert f"purchase_month={folder}/" in r["f"]
    again = wide_orders_export(spark, tiny)            # rewriting replaces, no duplicates
    assert again.count() == want.count()


def test_enriched_lines_are_written(spark, tiny):
    written = enrich_order_lines(spark, tiny)
    want = order_lines(Sources(spark, tiny))
    assert os.path.isdir(_local(work_path(spark, "enrich_order_lines", tiny)))
    assert not diff_rows([tuple(r) for r in written.collect()], [tuple(r) for r in want.collect()])


def test_chat_logs_are_json_files_one_record_per_conversation(spark, tiny):
    out = chat_log_export(spark, tiny)
    folder = _local(work_path(spark, "chat_logs", tiny))
    records = []
    for name in os.listdir(folder):
        if name.endswith(".json"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                records += [json.loads(line) for line in fh if line.strip()]
    messages = Sources(spark, tiny).chat_messages.collect()
    assert len(records) == out.count() == len({m["conv_id"] for m in messages})
    for rec in records:
        turns = sorted((m for m in messages if m["conv_id"] == rec["conv_id"]), key=lambda m: m["turn"])
        log = json.loads(rec["log_json"])
        assert rec["turns"] == len(turns) == len(log)
        assert [(e["role"], e["type"], e["content"]) for e in log] == \
            [(m["role"], "text", m["text"]) for m in turns]
    assert conversation_logs(Sources(spark, tiny).chat_messages).count() == len(records)
