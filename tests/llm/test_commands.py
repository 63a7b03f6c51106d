import pytest
from pyspark.sql.types import StructType

from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, write_parquet_file
from tillhouse import cli
from tillhouse.llm.commands import JOBS

ROWS = [(n, generate_text(40, n), "aa", 1) for n in range(20)]
ROWS += [(n, generate_text(40, n, "$$$ ша ко ми"), "bb", 0) for n in range(20, 40)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner for the test corpus that expands ``@name`` paths and loads ``@out``."""
    schema = StructType.fromDDL("doc_id long, text string, lang string, quality int")
    write_parquet_file(
        tmp_path / "corpus", [*ROWS, (99, generate_text(25, 0), None, None)], schema
    )

    def run_command(command):
        argv = f"{command} --documents @corpus".replace("@", f"{tmp_path}/").split()
        assert cli.main(argv, spark, JOBS) == 0
        return spark.read.parquet(str(tmp_path / "out")) if "@out" in command else None

    return run_command


def test_saved_models_are_applied_by_later_commands(run):
    run("train-language-model --model @languages.npz")
    tagged_df = run("tag-languages --model @languages.npz --save-to @out")
    assert_same_rows(
        tagged_df.select("doc_id", "language"),
        [row[::2] for row in ROWS] + [(99, "aa")],
    )

    run("train-quality-model --labels @corpus --model @quality.npz")
    filtered_df = run("filter-by-quality --model @quality.npz --save-to @out")
    assert_same_rows(filtered_df.select("doc_id"), zip([*range(20), 99]))


def test_accepts_json_config(run):
    pairs_df = run('similar-pairs --similarity {"threshold":0.5} --save-to @out')
    assert_same_rows(pairs_df, [(0, 99, 21 / 36)])
