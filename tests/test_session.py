from functools import partial

import pytest

from tillhouse.session import (
    checkpoint_folder,
    materialise,
    run_concurrently,
    temporary_scratch,
)
from tillhouse.sources.files import Folder


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialise(spark.range(0, 1, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_temporary_scratch_removes_only_its_own_files(spark):
    existing_df = materialise(spark.range(3))
    scratch = Folder(spark, checkpoint_folder(spark))
    entries_before = scratch.children()
    with temporary_scratch(spark):
        run_concurrently(
            spark, [partial(materialise, spark.range(size)) for size in (1, 2)]
        )
        assert len(scratch.children()) == len(entries_before) + 1
    assert scratch.children() == entries_before and existing_df.count() == 3


def test_run_concurrently_raises_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
