import re

import pytest

from classgauge.llm.tables import SCHEMAS
from classgauge.runtime import session_settings
from tests.llm.corpus import make_edge_case_documents, write_table
from tests.support import executed_plans


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Corpus of edge-case documents with null, duplicate, conflicting and orphaned labels."""
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    labels = [(n, 1, 0) for n in (1, 1, 10, 999, *range(100, 130))]
    labels += [(10, 0, 0), (4, 0, None), (None, 1, 0), (5, None, 1)]
    write_table(corpus_dir, "labels", labels)
    return write_table(corpus_dir, "documents", make_edge_case_documents())


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table_name in SCHEMAS:
        write_table(corpus_dir, table_name, [])
    return str(corpus_dir)


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def any_corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def split_joins(spark):
    """Run an action with broadcast joins off and low AQE skew thresholds, and return each skew join's first key."""
    settings = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }

    def get_skew_join_keys(action) -> set[str]:
        with session_settings(spark, settings), executed_plans(spark) as plans:
            action()
        return {
            key
            for plan in plans
            for key in re.findall(
                r"\(\d+\) \w+Join\(skew=true\).*\nLeft keys \[\d+\]: \[(\w+)#", plan
            )
        }

    return get_skew_join_keys
