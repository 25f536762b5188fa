"""Run pipeline stages in order, writing success markers so that a restart skips completed stages."""

import logging
from collections.abc import Callable

from tapeloom.sources.files import Folder

log = logging.getLogger(__name__)

Stages = dict[str, Callable[[], int]]


def run_stages(
    stages: Stages, folder: Folder, marker_dir: str, stop_after: str | None = None
) -> dict[str, int]:
    """Run stages with no marker in ``marker_dir``, through ``stop_after``, and return each completed stage's result."""
    if stop_after is not None and stop_after not in stages:
        raise ValueError(
            f"stop_after must be one of {', '.join(stages)}, not {stop_after!r}"
        )
    results = {}
    for position, (name, stage) in enumerate(stages.items(), start=1):
        marker_path = f"{marker_dir}/{name}"
        if not folder.exists(marker_path):
            log.info("starting stage %d, %s", position, name)
            folder.create_text(marker_path, str(stage()))
        results[name] = int(folder.read_text(marker_path))
        if name == stop_after:
            break
    return results
