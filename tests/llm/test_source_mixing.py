"""Fitted rates against a plain fit, on shares that the tokens can meet."""

from cohortclimate.llm import source_mixing


def fitted(cells, targets, rounds=200):
    """Iterative proportional fitting over a dictionary of cells."""
    total = sum(cells.values())
    fit = {cell: float(tokens) for cell, tokens in cells.items()}
    for _ in range(rounds):
        for k, shares in enumerate(targets):
            for value, share in shares.items():
                mass = sum(tokens for cell, tokens in fit.items() if cell[k] == value)
                for cell in fit:
                    if cell[k] == value:
                        fit[cell] *= share * total / mass
    top = max(fit[cell] / cells[cell] for cell in cells)
    return {cell: fit[cell] / cells[cell] / top for cell in cells}


def test_rates_equal_a_plain_fit(spark):
    cells = {(s, l, t): 100 + 37 * i for i, (s, l, t) in enumerate(
        (s, l, t) for s in ("web", "books", None) for l in ("en", "de") for t in ("general", "legal"))}
    targets = ({"web": 0.2, "books": 0.5, None: 0.3}, {"en": 0.5, "de": 0.5}, {"general": 0.6, "legal": 0.4})
    measured = spark.createDataFrame([(*cell, n) for cell, n in cells.items()],
                                     "source string, lang string, topic string, n_tokens long")
    tables = {name: spark.createDataFrame(list(shares.items()), "value string, share double")
              for name, shares in zip(source_mixing.STRATA, targets)}
    expected = fitted(cells, targets)
    for r in source_mixing.mixing_rates(measured, tables).collect():
        assert abs(r.rate - expected[r.source, r.lang, r.topic]) < 0.005
