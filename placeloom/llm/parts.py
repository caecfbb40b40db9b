"""Working through Arrow batches in small parts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd


def in_parts(batches: Iterable[pd.DataFrame], rows: int = 250) -> Iterator[pd.DataFrame]:
    """The same rows, a few at a time: what a task makes of a part is handed
    on before the next, so its memory doesn't follow the batch size."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at:at + rows]
