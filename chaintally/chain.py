"""Token and chain constants used as defaults throughout the library."""

# First topic of an ERC-20 log: the Keccak-256 hash of "Transfer(address,address,uint256)".
TRANSFER_SIGNATURE = (
    "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
)

# The contract to read logs from unless a job overrides it.
DEFAULT_CONTRACT = "0x70c3e5a1b94d2f6088ac51de7b3f90c4d2a6e817"

# Mints come from this address and burns go to it.
ZERO_ADDRESS = "0x" + "0" * 40

RAW_UNITS_PER_TOKEN = 1_000_000
BLOCKS_PER_SECOND = 2
