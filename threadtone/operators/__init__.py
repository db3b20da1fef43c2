"""DataFrame transformations, from text cleaning to sentiment reporting."""
