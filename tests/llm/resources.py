"""Helpers for measuring a job's shuffle disk usage and Python worker count."""

from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path


def peak_shuffle_share(spark, job):
    """Run `job` and return its peak shuffle disk usage as a fraction of shuffle bytes written."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    folders = [Path(folder) for folder in disk_manager.localDirsString()]

    def list_shuffle_files():
        return {path for folder in folders for path in folder.glob("*/shuffle_*.data")}

    existing_files = list_shuffle_files()
    written_sizes = {}
    peak_bytes = 0
    is_done = False
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        while not is_done:
            is_done, current_sizes = bool(wait([future], 0.05).done), {}
            for path in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    current_sizes[path] = path.stat().st_size
            written_sizes |= current_sizes
            peak_bytes = max(peak_bytes, sum(current_sizes.values()))
        future.result()
    return peak_bytes / sum(written_sizes.values())


def max_python_steps_per_task(plan):
    """Return the maximum Python operators per task in a physical plan. Each uses its own worker."""

    def walk(node, parent_steps):
        name, children = node.nodeName(), node.children()
        steps = 0 if "Exchange" in name else parent_steps + ("Arrow" in name)
        return max(
            [steps, *[walk(children.apply(i), steps) for i in range(children.size())]]
        )

    return walk(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan, 0
    )
