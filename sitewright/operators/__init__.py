"""DataFrame-to-DataFrame operators: hierarchy closure, key resolution, matching, ids, links."""
