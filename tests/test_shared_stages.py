"""Jobs of one session share stored stages, but never those of replaced input."""

import shutil

from trackloss.plans import jobs
from trackloss.plans.fleet import Fleet


def test_replaced_input_changes_the_next_result(spark, small_dir, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("irradiance_raw", "weather_raw"):  # contents only: the originals can be read-only
        shutil.copyfile(f"{small_dir}/{name}.parquet", folder / f"{name}.parquet")
    before = jobs.weather_ingest(spark, str(folder)).count()
    assert Fleet.shared(spark, str(folder)) is Fleet.shared(spark, str(folder))
    first_half = spark.read.parquet(f"{small_dir}/weather_raw.parquet").where("plant_id % 2 = 0")
    first_half.write.parquet(str(tmp_path / "new"))
    part = next((tmp_path / "new").glob("part-*.parquet"))
    shutil.copyfile(part, folder / "weather_raw.parquet")
    after = jobs.weather_ingest(spark, str(folder)).count()
    assert 0 < after < before
