-- After the last delivery, the stored history is the history of the whole export.
SELECT * FROM service_history
