"""Write several tables side by side."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame


def write_all(frames: dict[str, DataFrame], out: str, threads: int = 8) -> dict[str, str]:
    """Write independent frames as Parquet folders under ``out``, several jobs at a time.

    Each write is its own Spark job; submitting them from a small thread pool
    lets the scheduler run small tables side by side instead of one after
    another.  Returns the folder of each frame.
    """
    def write(item):
        name, df = item
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=threads) as pool:
        return dict(pool.map(write, frames.items()))
