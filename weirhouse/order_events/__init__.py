"""Change data capture (CDC) for the order events table: a topic of envelopes with before and after row images."""
