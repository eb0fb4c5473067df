import pytest

from rankloom.storage import materialize, publishing, create_scratch_folder


def test_scratch_data_is_stored_in_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    assert spark.conf.get("spark.checkpoint.dir", "") in checkpoint_dir
    assert str(create_scratch_folder(spark, "trial")).startswith(checkpoint_dir)
    assert "ReliableCheckpointRDD" in materialized_df.rdd.toDebugString().decode()


def test_failed_write_leaves_no_partial_output(folder, tmp_path):
    with pytest.raises(KeyboardInterrupt), publishing(folder / "out") as staging_dir:
        (staging_dir / "half.json").write_json({})
        raise KeyboardInterrupt
    assert list(tmp_path.iterdir()) == []


def test_committed_output_is_not_overwritten(folder):
    with publishing(folder / "out") as staging_dir:
        (staging_dir / "a.json").write_json("first")
    with pytest.raises(FileExistsError), publishing(folder / "out") as staging_dir:
        (staging_dir / "a.json").write_json("second")
    assert (folder / "out" / "a.json").read_json() == "first"


def test_uncommitted_output_at_target_is_backed_up(folder, tmp_path):
    (folder / "out" / "old.json").write_json("old")
    with publishing(folder / "out") as staging_dir:
        (staging_dir / "new.json").write_json("new")
    assert not (folder / "out" / "old.json").exists()
    assert len(list(tmp_path.glob("_unfinished-*/out/old.json"))) == 1
