import pytest
from pyspark.sql import functions as F

from icebed.operators.arrays import TrackShapeError
from icebed.plans import arrays, workflows
from icebed.sources.tables import array_slabs

JOBS = [arrays.training_table_from_arrays, workflows.array_in_sample_shallow, workflows.array_subsample_holdout,
        workflows.learning_curve, workflows.array_sample_holdout_report, workflows.array_holdout_native]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_training_stops_on_broken_arrays(spark, sf_small, scratch_dir, job):
    slabs = array_slabs(spark, sf_small)
    lost = slabs.where("name = 'surf_dhdt'").agg(F.min(F.struct("i", "j0"))).first()[0]
    gone = (F.col("name") == "surf_dhdt") & (F.col("i") == lost.i) & (F.col("j0") == lost.j0)
    slabs.where(~gone).write.parquet(f"{scratch_dir}/hole/array_slabs.parquet")
    with pytest.raises(arrays.SlabIntegrityError):
        job(spark, f"{scratch_dir}/hole")
    slabs.where("name != 'track_bed'").write.parquet(f"{scratch_dir}/trackless/array_slabs.parquet")
    with pytest.raises(TrackShapeError):
        job(spark, f"{scratch_dir}/trackless")
