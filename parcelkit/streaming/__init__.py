"""Incremental and streaming maintenance of the shipment master, first
handovers and the published opt-in list."""
