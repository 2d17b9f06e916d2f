-- Metric vault facts with their metric name.
SELECT f.*, d.metric FROM metric_facts f JOIN metric_dim d ON d.metric_key = f.metric_key
