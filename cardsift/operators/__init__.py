"""DataFrame transformations that can be chained with `DataFrame.transform`.

The data can be heavily skewed: a single card, cardholder, merchant or value may account for a third of the rows.
`blocks`, `history` and `lookup` provide the utilities that other modules use to spread these hot keys across tasks.
"""
