$loaded_warehouse
