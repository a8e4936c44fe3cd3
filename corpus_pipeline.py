"""From a raw corpus to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept and is saved before the next one starts.
All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homesift.llm.common import read_table, saved
from homesift.llm.decontaminate import keep_clean_documents
from homesift.llm.jaccard_join import keep_one_per_group
from homesift.llm.line_windows import keep_new_lines
from homesift.llm.packing import packed_documents
from homesift.llm.quality_rules import keep_good_documents

STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", keep_new_lines),
    ("near duplicates", keep_one_per_group),
    ("benchmark decontamination", keep_clean_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the documents that pass every stage."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
