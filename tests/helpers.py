import numpy as np
import pandas as pd


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], rtol: float = 1e-9):
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    got = got[list(want.columns)]
    assert len(got) == len(want), (len(got), len(want))
    order = [k for k in keys]
    got = got.sort_values(order, na_position="first").reset_index(drop=True)
    want = want.sort_values(order, na_position="first").reset_index(drop=True)
    for col in want.columns:
        a, b = got[col], want[col]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = pd.to_numeric(a, errors="coerce").to_numpy(dtype=float)
            b = pd.to_numeric(b, errors="coerce").to_numpy(dtype=float)
            assert np.allclose(a, b, rtol=rtol, atol=1e-9, equal_nan=True), col
        elif pd.api.types.is_datetime64_any_dtype(a) or pd.api.types.is_datetime64_any_dtype(b):
            assert (pd.to_datetime(a).fillna(pd.Timestamp(0)) == pd.to_datetime(b).fillna(pd.Timestamp(0))).all(), col
        else:
            a = a.astype(object).where(a.notna(), None)
            b = b.astype(object).where(b.notna(), None)
            assert [None if x is None else str(x) for x in a] == [None if x is None else str(x) for x in b], col
