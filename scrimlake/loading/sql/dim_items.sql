SELECT item_id, item_name, version FROM newest_items
