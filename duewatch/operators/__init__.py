"""DataFrame transformations: joins, profiles, features, splits and audits."""
