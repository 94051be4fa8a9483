"""Models of ratings, review text and reviewers. Each is trained only on the rows passed by the caller."""
