"""Sources and sinks: store keys, key/value text, catalogue and model lines, snapshots."""
