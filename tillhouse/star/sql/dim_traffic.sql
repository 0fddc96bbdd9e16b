SELECT traffic_key, source, source_name, device FROM traffic
