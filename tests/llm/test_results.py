"""Compare the corpus jobs' exact columns with reference DuckDB SQL on the medium dataset and synthetic edge cases."""

import math

import numpy as np
import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from weirhouse.llm import queries, sql
from weirhouse.sources.tables import create_literal_df

# Each case is (job, reference SQL, number of leading output columns the SQL covers).
CASES = {
    "texts": (queries.minhash_near_dedup, sql.NEAR_DUPLICATE_GROUPS, 4),
    "embeddings": (queries.embedding_near_dedup, sql.EMBEDDING_GROUPS, 4),
    "measures": (queries.quality_rules, sql.TEXT_MEASURES, 7),
    "licenses": (queries.license_scan, sql.LICENSE_PHRASES, 6),
}


@pytest.fixture(scope="module")
def folders(spark, data_dirs, tmp_path_factory) -> dict[str, str]:
    edge_case_dir = tmp_path_factory.mktemp("odd")
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1),
        f"{prose(1)} CC-BY-NC",
        "Under the MIT license; cc by ncx; Apache License Version 2",
    ]
    documents(spark, texts).write.parquet(f"{edge_case_dir}/documents.parquet")
    unit_vectors = [
        [math.cos(angle), math.sin(angle)] for angle in np.arange(0, 2, 0.2)
    ]
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, 0.0, 0.0],
        *unit_vectors,
        unit_vectors[0],
    ]
    embeddings_df = create_literal_df(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )
    embeddings_df.write.parquet(f"{edge_case_dir}/embeddings.parquet")
    return {"medium": data_dirs["medium"], "odd": str(edge_case_dir)}


@pytest.mark.parametrize("data", ["medium", "odd"])
@pytest.mark.parametrize("case", CASES)
def test_job_matches_reference_sql(spark, folders, case, data):
    job, reference_sql, n_columns = CASES[case]
    result = job(spark, folders[data])
    assert_matches_sql(
        result.select(*result.columns[:n_columns]), reference_sql, folders[data]
    )
