SELECT account_id, entity, archived
FROM (SELECT DISTINCT account_id FROM api_pages),
     unnest(['build', 'item', 'salesorder', 'shipment', 'workorder']) AS entities(entity),
     unnest(['no', 'yes']) AS states(archived)
