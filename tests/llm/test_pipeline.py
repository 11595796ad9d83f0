import random
import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from holdall.llm.corpus import spool
from holdall.llm.queries import train_toxicity_model
from holdall.sources.folders import materialize
from tests.llm.corpora import corpus, replace_random_words, generate_words

_rng = random.Random(16)
VOCABULARY = generate_words(_rng, 500)


def line(n_words: int = 60) -> str:
    return " ".join(_rng.choices(VOCABULARY, k=n_words))


FOOTER = line(12)
ITEM_LINES = [line(20), line(20), line(20)]
BENCHMARK_ITEM = "\n".join(ITEM_LINES)
CLEAN_DOCS = {doc_id: line() for doc_id in range(200)}
# "blorgwit" is a made-up placeholder for a toxic term.
TOXIC_DOCS = {doc_id: f"{line()} blorgwit blorgwit" for doc_id in range(200, 250)}
INJECTED_DOCS = {
    300: CLEAN_DOCS[0],
    301: " ".join(replace_random_words(_rng, CLEAN_DOCS[1].split(), 1)),
    302: f"{line()} {BENCHMARK_ITEM} {line()}",
    303: f"{line()} {BENCHMARK_ITEM} {line()}",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        doc_id: f"{text}\n{FOOTER}"
        for doc_id, text in (CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items()
    }
    docs_df = corpus(spark, texts.items()).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    labels_df = docs_df.filter("doc_id < 300").selectExpr(
        "doc_id", "int(doc_id >= 200) AS toxic"
    )
    benchmark_df = corpus(spark, [(1, BENCHMARK_ITEM)], id_name="item_id")
    for name, df in {
        "documents": docs_df,
        "labels": labels_df,
        "benchmark": benchmark_df,
    }.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_task_code_deserializes_without_package_installed(spark, corpus_dir, tmp_path):
    pickled_scorer = cloudpickle.dumps(train_toxicity_model(spark, corpus_dir).score)
    script = "import pickle, pyarrow, sys; pickle.load(sys.stdin.buffer)(pyarrow.array(['a text']))"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_scorer, cwd=tmp_path, check=True
    )
