"""Classification metrics computed with pandas."""


def f1(labels, predictions):
    return 2 * (labels * predictions).sum() / (labels + predictions).sum()


def area_under_roc(labels, scores):
    n_positive = labels.sum()
    n_negative = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def assert_finds_frauds(df):
    assert df.score.between(0, 1).all() and (df.prediction == (df.score > 0.5)).all()
    assert f1(df.label, df.prediction) >= 2 * f1(df.label, 1)
    assert area_under_roc(df.label, df.score) >= 0.7
