"""DataFrame-to-DataFrame operators: events, histories, profiles, reports, segments, triggers."""
