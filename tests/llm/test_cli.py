"""Test the corpus CLI end to end, from input tables to stored outputs."""

import random

from tests.llm.corpus import make_documents, generate_text
from tests.support import make_df
from wardlens.llm.cli import main
from wardlens.sources.stages import Stage, read_stage


def test_train_filter_and_query_commands_run_end_to_end(spark, tmp_path):
    rng, labelled_dir, crawl_dir, out_dir = random.Random(0), *(
        f"{tmp_path}/{name}" for name in ("labelled", "crawl", "out")
    )
    # The insult and its obfuscated spelling are synthetic test data.
    toxic_texts = [
        f"{generate_text(rng, 5)} nitwit {generate_text(rng, 5)}" for _ in range(40)
    ]
    make_documents(
        spark, toxic_texts + [generate_text(rng, 20) for _ in range(100)]
    ).write.parquet(f"{labelled_dir}/documents.parquet")
    labels = make_df(
        spark,
        "doc_id long, toxic int",
        [(doc_id, int(doc_id < 40)) for doc_id in range(140)],
    )
    labels.write.parquet(f"{labelled_dir}/labels.parquet")
    crawled_texts = ["bane n.i.t.w.i.t kilu", "bane kilu rate somi ven dar", None]
    make_documents(spark, crawled_texts).write.parquet(f"{crawl_dir}/documents.parquet")

    assert (
        main(["train", "toxicity", "--input", labelled_dir, "--output", out_dir]) == 0
    )
    assert (
        main(
            [
                "filter",
                "toxicity",
                "--models",
                out_dir,
                "--input",
                crawl_dir,
                "--output",
                out_dir,
            ]
        )
        == 0
    )
    filtered_dir = Stage(spark, out_dir, "toxicity_filter").require().path
    assert (
        main(
            ["query", "document_sketches", "--input", filtered_dir, "--output", out_dir]
        )
        == 0
    )
    sketches_df = read_stage(spark, out_dir, "document_sketches").select(
        "doc_id", "distinct_shingles"
    )
    assert sorted(sketches_df.collect()) == [(1, 2), (2, 0)]


def test_filter_without_model_fails_with_clear_error(spark, tmp_path, caplog):
    empty_dir = str(tmp_path)
    assert (
        main(
            [
                "filter",
                "quality",
                "--models",
                empty_dir,
                "--input",
                empty_dir,
                "--output",
                empty_dir,
            ]
        )
        == 1
    )
    assert "'quality_model' has no finished output" in caplog.text
